-- Rows loaded per quiz table, day and site: the sixteen dimension logs and the answers.
WITH {{include cte_line_loads}}, {{include cte_answers}}
SELECT 'chapters' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM chapters GROUP BY dt, dn
UNION ALL
SELECT 'chapter_lists' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM chapter_lists GROUP BY dt, dn
UNION ALL
SELECT 'points' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM points GROUP BY dt, dn
UNION ALL
SELECT 'point_questions' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM point_questions GROUP BY dt, dn
UNION ALL
SELECT 'site_courses' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM site_courses GROUP BY dt, dn
UNION ALL
SELECT 'courses' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM courses GROUP BY dt, dn
UNION ALL
SELECT 'course_subjects' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM course_subjects GROUP BY dt, dn
UNION ALL
SELECT 'quiz_websites' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM quiz_websites GROUP BY dt, dn
UNION ALL
SELECT 'majors' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM majors GROUP BY dt, dn
UNION ALL
SELECT 'businesses' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM businesses GROUP BY dt, dn
UNION ALL
SELECT 'paper_views' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM paper_views GROUP BY dt, dn
UNION ALL
SELECT 'center_papers' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM center_papers GROUP BY dt, dn
UNION ALL
SELECT 'papers' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM papers GROUP BY dt, dn
UNION ALL
SELECT 'centers' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM centers GROUP BY dt, dn
UNION ALL
SELECT 'questions' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM questions GROUP BY dt, dn
UNION ALL
SELECT 'question_types' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM question_types GROUP BY dt, dn
UNION ALL
SELECT 'answers' AS "table", dt, dn, CAST(count(*) AS BIGINT) AS rows FROM answers GROUP BY dt, dn
