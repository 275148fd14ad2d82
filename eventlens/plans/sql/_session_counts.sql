-- Session-grain flag sums over a grouping.  Parameters: start, end, s1cond, by.
SELECT ${by},
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{_funnel_session start=${start} end=${end} s1cond=${s1cond}}} GROUP BY ${by}
