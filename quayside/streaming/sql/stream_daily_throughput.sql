SELECT event_date, event_type, event_count, total_qty FROM {flow_throughput ON streamed_cells}
