SELECT parent_id, name, line_id, queued_at, p.md5, action, handle_id, count(*) OVER same AS n_lines
FROM registration_plan p JOIN upload_manifest USING (line_id, parent_id)
WHERE action != 'reject'
WINDOW same AS (PARTITION BY parent_id, name)
QUALIFY row_number() OVER (same ORDER BY queued_at DESC, line_id DESC) = 1
