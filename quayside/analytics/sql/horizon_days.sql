SELECT range::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)
