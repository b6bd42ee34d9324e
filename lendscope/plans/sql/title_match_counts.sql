SELECT series_name, count(title) AS num_rows FROM holidays LEFT JOIN holiday_rows USING (series_name) GROUP BY ALL
