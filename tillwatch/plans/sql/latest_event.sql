SELECT max(timestamp_parsed) FROM $clean_payments
