SELECT Years, diagnosis, Total_billing,
       max(Total_billing) OVER (PARTITION BY Years) AS year_max_billing,
       max(Total_billing) OVER () AS overall_max_billing
FROM ${billing_by_diagnosis}
QUALIFY Years IN (2022, 2023, 2024)
