-- Every rejected raw line with its source and reason.
{{include cte_line_loads}},
rejected AS (
SELECT 'reg_lines' AS source, line, _reason AS reason FROM parsed_registrations WHERE _reason IS NOT NULL
UNION ALL
SELECT 'ad' AS source, line, _reason AS reason FROM parsed_ads WHERE _reason IS NOT NULL
UNION ALL
SELECT 'member_lines' AS source, line, _reason AS reason FROM parsed_members WHERE _reason IS NOT NULL
UNION ALL
SELECT 'website' AS source, line, _reason AS reason FROM parsed_member_sites WHERE _reason IS NOT NULL
UNION ALL
SELECT 'payment_lines' AS source, line, _reason AS reason FROM parsed_payments WHERE _reason IS NOT NULL
UNION ALL
SELECT 'vip_level' AS source, line, _reason AS reason FROM parsed_vip_levels WHERE _reason IS NOT NULL
UNION ALL
SELECT 'chapter' AS source, line, _reason AS reason FROM parsed_chapters WHERE _reason IS NOT NULL
UNION ALL
SELECT 'chapter_list' AS source, line, _reason AS reason FROM parsed_chapter_lists WHERE _reason IS NOT NULL
UNION ALL
SELECT 'point' AS source, line, _reason AS reason FROM parsed_points WHERE _reason IS NOT NULL
UNION ALL
SELECT 'point_question' AS source, line, _reason AS reason FROM parsed_point_questions WHERE _reason IS NOT NULL
UNION ALL
SELECT 'site_course' AS source, line, _reason AS reason FROM parsed_site_courses WHERE _reason IS NOT NULL
UNION ALL
SELECT 'course' AS source, line, _reason AS reason FROM parsed_courses WHERE _reason IS NOT NULL
UNION ALL
SELECT 'course_edusubject' AS source, line, _reason AS reason FROM parsed_course_subjects WHERE _reason IS NOT NULL
UNION ALL
SELECT 'qz_website' AS source, line, _reason AS reason FROM parsed_quiz_websites WHERE _reason IS NOT NULL
UNION ALL
SELECT 'major' AS source, line, _reason AS reason FROM parsed_majors WHERE _reason IS NOT NULL
UNION ALL
SELECT 'business' AS source, line, _reason AS reason FROM parsed_businesses WHERE _reason IS NOT NULL
UNION ALL
SELECT 'paper_view' AS source, line, _reason AS reason FROM parsed_paper_views WHERE _reason IS NOT NULL
UNION ALL
SELECT 'center_paper' AS source, line, _reason AS reason FROM parsed_center_papers WHERE _reason IS NOT NULL
UNION ALL
SELECT 'paper' AS source, line, _reason AS reason FROM parsed_papers WHERE _reason IS NOT NULL
UNION ALL
SELECT 'center' AS source, line, _reason AS reason FROM parsed_centers WHERE _reason IS NOT NULL
UNION ALL
SELECT 'question' AS source, line, _reason AS reason FROM parsed_questions WHERE _reason IS NOT NULL
UNION ALL
SELECT 'question_type' AS source, line, _reason AS reason FROM parsed_question_types WHERE _reason IS NOT NULL
)
