WITH raw_transactions AS $bronze_parse
SELECT * FROM $gold_metrics WHERE window_end <= $latest_event - INTERVAL 10 MINUTE
