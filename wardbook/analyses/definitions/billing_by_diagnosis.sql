SELECT Years, diagnosis, sum(billing_amount)::BIGINT AS Total_billing, count(*) AS Number_of_visits,
       round(1000 * sum(billing_amount) // count(billing_amount) / 10) / 100
           AS Average_billing_per_visit
FROM ${_shown_stays} GROUP BY ALL
