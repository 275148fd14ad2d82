-- Distinct devices by cohort date and day offset 0..60 as a matrix.
SELECT action_date,
  CAST(sum(CASE WHEN retain_date = 0 THEN 1 END) AS BIGINT) AS "0",
  CAST(sum(CASE WHEN retain_date = 1 THEN 1 END) AS BIGINT) AS "1",
  CAST(sum(CASE WHEN retain_date = 2 THEN 1 END) AS BIGINT) AS "2",
  CAST(sum(CASE WHEN retain_date = 3 THEN 1 END) AS BIGINT) AS "3",
  CAST(sum(CASE WHEN retain_date = 4 THEN 1 END) AS BIGINT) AS "4",
  CAST(sum(CASE WHEN retain_date = 5 THEN 1 END) AS BIGINT) AS "5",
  CAST(sum(CASE WHEN retain_date = 6 THEN 1 END) AS BIGINT) AS "6",
  CAST(sum(CASE WHEN retain_date = 7 THEN 1 END) AS BIGINT) AS "7",
  CAST(sum(CASE WHEN retain_date = 8 THEN 1 END) AS BIGINT) AS "8",
  CAST(sum(CASE WHEN retain_date = 9 THEN 1 END) AS BIGINT) AS "9",
  CAST(sum(CASE WHEN retain_date = 10 THEN 1 END) AS BIGINT) AS "10",
  CAST(sum(CASE WHEN retain_date = 11 THEN 1 END) AS BIGINT) AS "11",
  CAST(sum(CASE WHEN retain_date = 12 THEN 1 END) AS BIGINT) AS "12",
  CAST(sum(CASE WHEN retain_date = 13 THEN 1 END) AS BIGINT) AS "13",
  CAST(sum(CASE WHEN retain_date = 14 THEN 1 END) AS BIGINT) AS "14",
  CAST(sum(CASE WHEN retain_date = 15 THEN 1 END) AS BIGINT) AS "15",
  CAST(sum(CASE WHEN retain_date = 16 THEN 1 END) AS BIGINT) AS "16",
  CAST(sum(CASE WHEN retain_date = 17 THEN 1 END) AS BIGINT) AS "17",
  CAST(sum(CASE WHEN retain_date = 18 THEN 1 END) AS BIGINT) AS "18",
  CAST(sum(CASE WHEN retain_date = 19 THEN 1 END) AS BIGINT) AS "19",
  CAST(sum(CASE WHEN retain_date = 20 THEN 1 END) AS BIGINT) AS "20",
  CAST(sum(CASE WHEN retain_date = 21 THEN 1 END) AS BIGINT) AS "21",
  CAST(sum(CASE WHEN retain_date = 22 THEN 1 END) AS BIGINT) AS "22",
  CAST(sum(CASE WHEN retain_date = 23 THEN 1 END) AS BIGINT) AS "23",
  CAST(sum(CASE WHEN retain_date = 24 THEN 1 END) AS BIGINT) AS "24",
  CAST(sum(CASE WHEN retain_date = 25 THEN 1 END) AS BIGINT) AS "25",
  CAST(sum(CASE WHEN retain_date = 26 THEN 1 END) AS BIGINT) AS "26",
  CAST(sum(CASE WHEN retain_date = 27 THEN 1 END) AS BIGINT) AS "27",
  CAST(sum(CASE WHEN retain_date = 28 THEN 1 END) AS BIGINT) AS "28",
  CAST(sum(CASE WHEN retain_date = 29 THEN 1 END) AS BIGINT) AS "29",
  CAST(sum(CASE WHEN retain_date = 30 THEN 1 END) AS BIGINT) AS "30",
  CAST(sum(CASE WHEN retain_date = 31 THEN 1 END) AS BIGINT) AS "31",
  CAST(sum(CASE WHEN retain_date = 32 THEN 1 END) AS BIGINT) AS "32",
  CAST(sum(CASE WHEN retain_date = 33 THEN 1 END) AS BIGINT) AS "33",
  CAST(sum(CASE WHEN retain_date = 34 THEN 1 END) AS BIGINT) AS "34",
  CAST(sum(CASE WHEN retain_date = 35 THEN 1 END) AS BIGINT) AS "35",
  CAST(sum(CASE WHEN retain_date = 36 THEN 1 END) AS BIGINT) AS "36",
  CAST(sum(CASE WHEN retain_date = 37 THEN 1 END) AS BIGINT) AS "37",
  CAST(sum(CASE WHEN retain_date = 38 THEN 1 END) AS BIGINT) AS "38",
  CAST(sum(CASE WHEN retain_date = 39 THEN 1 END) AS BIGINT) AS "39",
  CAST(sum(CASE WHEN retain_date = 40 THEN 1 END) AS BIGINT) AS "40",
  CAST(sum(CASE WHEN retain_date = 41 THEN 1 END) AS BIGINT) AS "41",
  CAST(sum(CASE WHEN retain_date = 42 THEN 1 END) AS BIGINT) AS "42",
  CAST(sum(CASE WHEN retain_date = 43 THEN 1 END) AS BIGINT) AS "43",
  CAST(sum(CASE WHEN retain_date = 44 THEN 1 END) AS BIGINT) AS "44",
  CAST(sum(CASE WHEN retain_date = 45 THEN 1 END) AS BIGINT) AS "45",
  CAST(sum(CASE WHEN retain_date = 46 THEN 1 END) AS BIGINT) AS "46",
  CAST(sum(CASE WHEN retain_date = 47 THEN 1 END) AS BIGINT) AS "47",
  CAST(sum(CASE WHEN retain_date = 48 THEN 1 END) AS BIGINT) AS "48",
  CAST(sum(CASE WHEN retain_date = 49 THEN 1 END) AS BIGINT) AS "49",
  CAST(sum(CASE WHEN retain_date = 50 THEN 1 END) AS BIGINT) AS "50",
  CAST(sum(CASE WHEN retain_date = 51 THEN 1 END) AS BIGINT) AS "51",
  CAST(sum(CASE WHEN retain_date = 52 THEN 1 END) AS BIGINT) AS "52",
  CAST(sum(CASE WHEN retain_date = 53 THEN 1 END) AS BIGINT) AS "53",
  CAST(sum(CASE WHEN retain_date = 54 THEN 1 END) AS BIGINT) AS "54",
  CAST(sum(CASE WHEN retain_date = 55 THEN 1 END) AS BIGINT) AS "55",
  CAST(sum(CASE WHEN retain_date = 56 THEN 1 END) AS BIGINT) AS "56",
  CAST(sum(CASE WHEN retain_date = 57 THEN 1 END) AS BIGINT) AS "57",
  CAST(sum(CASE WHEN retain_date = 58 THEN 1 END) AS BIGINT) AS "58",
  CAST(sum(CASE WHEN retain_date = 59 THEN 1 END) AS BIGINT) AS "59",
  CAST(sum(CASE WHEN retain_date = 60 THEN 1 END) AS BIGINT) AS "60"
FROM {{retention_rows}} GROUP BY action_date
