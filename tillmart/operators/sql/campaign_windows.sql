-- The marketing calendar.
SELECT campaign, first_day::DATE AS first_day, last_day::DATE AS last_day
FROM (VALUES
    ('CNY', '2021-12-26', '2022-02-28'),
    ('CNY', '2022-12-26', '2023-01-31'),
    ('CNY', '2023-12-26', '2024-02-29'),
    ('CD', '2022-05-05', '2022-06-09'),
    ('CD', '2023-05-10', '2023-06-07'),
    ('CD', '2024-05-10', '2024-06-07'),
    ('SUMMER', '2022-06-10', '2022-08-31'),
    ('SUMMER', '2023-06-08', '2023-08-31'),
    ('SUMMER', '2024-06-08', '2024-08-31'),
    ('HOLIDAY', '2022-11-20', '2022-12-25'),
    ('HOLIDAY', '2023-11-20', '2023-12-25'),
    ('HOLIDAY', '2024-11-20', '2024-12-25')
) calendar(campaign, first_day, last_day)
