-- Seven daily product metrics over a date window, with new posts measured over the
-- whole log. Parameters: :actions_table (the raw action table, bound by name),
-- :start_day and :end_day (inclusive dates).
WITH normalised AS (
  SELECT user_id,
         post_id,
         lower(btrim(action, ' \t\n\r\u000C\u000B')) AS action,
         time,
         gender, age, country,
         btrim(city, ' \t\n\r\u000C\u000B') AS city,
         os, source, exp_group
  FROM IDENTIFIER(:actions_table)
),
valid AS (
  SELECT * FROM normalised WHERE action IN ('like', 'view')
),
-- Records equal in every column but ingest_time are one action.
actions AS (
  SELECT DISTINCT *
  FROM valid
  WHERE to_date(time) BETWEEN CAST(:start_day AS DATE) AND CAST(:end_day AS DATE)
),
per_user AS (
  SELECT to_date(time) AS day, user_id,
         count_if(action = 'like') AS likes,
         count_if(action = 'view') AS views
  FROM actions
  GROUP BY to_date(time), user_id
),
activity AS (
  SELECT day, count(*) AS dau, sum(likes) AS likes, sum(views) AS views
  FROM per_user
  GROUP BY day
),
first_seen AS (
  SELECT post_id, to_date(min(time)) AS day
  FROM valid
  WHERE post_id IS NOT NULL
  GROUP BY post_id
),
new_posts AS (
  SELECT day, count(post_id) AS new_posts FROM first_seen GROUP BY day
)
SELECT a.day,
       a.dau,
       a.likes,
       a.views,
       rint(try_divide(CAST(a.likes AS DOUBLE), a.views) * 1000) / 1000 AS ctr,
       rint(try_divide(CAST(a.likes AS DOUBLE), a.dau) * 1000) / 1000 AS avg_likes,
       rint(try_divide(CAST(a.views AS DOUBLE), a.dau) * 1000) / 1000 AS avg_views,
       n.new_posts
FROM activity a
JOIN new_posts n ON a.day = n.day
