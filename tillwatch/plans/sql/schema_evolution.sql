SELECT topic, msg_partition, msg_offset, transaction_id, amount,
    body ->> 'currency' AS currency,
    body ->> 'channel' AS channel
FROM $bronze_parse JOIN $message_objects USING (topic, msg_partition, msg_offset)
