-- Each card's holder on every day on which anything that was ever behind it changes, reduced to the days of change.
WITH k AS (
    SELECT *, coalesce(update_dt, create_dt, DATE '-infinity') AS dated FROM bank_cards WHERE card_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_num, dated ORDER BY account DESC NULLS LAST) = 1
), a AS (
    SELECT *, coalesce(update_dt, create_dt, DATE '-infinity') AS dated FROM bank_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account, dated ORDER BY valid_to DESC NULLS LAST, client DESC NULLS LAST) = 1
), c AS (
    SELECT *, coalesce(update_dt, create_dt, DATE '-infinity') AS dated FROM bank_clients
    QUALIFY row_number() OVER (
        PARTITION BY client_id, dated
        ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, passport_num DESC NULLS LAST, passport_valid_to DESC NULLS LAST,
                 phone DESC NULLS LAST) = 1
), days AS (
    SELECT DISTINCT card_num, unnest([DATE '-infinity', k.dated, a.dated, c.dated]) AS day
    FROM k LEFT JOIN a USING (account) LEFT JOIN c ON client_id = client
), held AS (
    SELECT d.card_num, day,
           {'account': k.account, 'account_valid_to': valid_to, 'client_id': client_id, 'passport': passport_num,
            'passport_valid_to': passport_valid_to, 'fio': concat_ws(' ', last_name, first_name, patronymic),
            'phone': phone} AS holder
    FROM days d JOIN k USING (card_num) LEFT JOIN a USING (account) LEFT JOIN c ON client_id = client
    WHERE day IS NOT NULL
    -- Of each dimension, the latest version dated by that day, or else its first.
    QUALIFY row_number() OVER (
        PARTITION BY d.card_num, day
        ORDER BY if(k.dated <= day, k.dated, NULL) DESC NULLS LAST, k.dated,
                 if(a.dated <= day, a.dated, NULL) DESC NULLS LAST, a.dated,
                 if(c.dated <= day, c.dated, NULL) DESC NULLS LAST, c.dated) = 1
)
SELECT card_num, nullif(day, DATE '-infinity') AS period_start,
       lead(day) OVER (PARTITION BY card_num ORDER BY day) AS period_end, holder.*
FROM (SELECT * FROM held QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY card_num ORDER BY day))
