SELECT * FROM $merchant_metrics WHERE window_end <= $latest_event - INTERVAL 15 MINUTE
