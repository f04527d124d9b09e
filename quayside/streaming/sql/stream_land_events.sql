SELECT * FROM land_webhook_events
