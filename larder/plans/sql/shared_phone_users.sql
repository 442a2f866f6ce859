-- Phones held by more than one distinct user after keeping only ASCII digits and reading an 11-digit number starting with 8 as starting with 7.
WITH phones AS (
    SELECT user_id, user_phone FROM app_users
    UNION ALL
    SELECT user_id, user_phone FROM feed_rows WHERE user_id IS NOT NULL AND user_phone IS NOT NULL
), digits AS (
    SELECT user_id, regexp_replace(user_phone, '[^0-9]', '', 'g') AS d
    FROM phones
    WHERE user_id IS NOT NULL AND user_phone IS NOT NULL
), pairs AS (
    SELECT DISTINCT CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE d END AS phone_digits,
                    CAST(user_id AS BIGINT) AS user_id
    FROM digits
    WHERE d <> ''
)
SELECT phone_digits, COUNT(*) AS users, list_sort(list(user_id)) AS user_ids
FROM pairs
GROUP BY phone_digits
HAVING COUNT(*) > 1
