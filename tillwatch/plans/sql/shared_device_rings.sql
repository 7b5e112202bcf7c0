WITH RECURSIVE payments AS (
    SELECT user_id, nullif(device_id, '') AS device_id, is_fraud FROM $clean_payments WHERE user_id IS NOT NULL
), uses AS (
    SELECT DISTINCT user_id, device_id FROM payments
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour FROM uses AS one JOIN uses AS other USING (device_id)
), reach (user_id, reached) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION
    SELECT neighbour, reached FROM reach JOIN links USING (user_id) WHERE reached < neighbour
), members AS (
    SELECT user_id, min(reached) AS ring_id FROM reach GROUP BY user_id
), rings AS (
    SELECT ring_id,
        count(DISTINCT user_id) AS ring_users,
        count(DISTINCT device_id) AS ring_devices,
        count(*) AS ring_transactions,
        count(*) FILTER (is_fraud) AS ring_frauds
    FROM payments JOIN members USING (user_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
