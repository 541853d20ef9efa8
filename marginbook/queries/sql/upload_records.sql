SELECT * FROM upload_lines JOIN upload_validation USING (file_id)
WHERE verdict = 'accepted' AND NOT is_broken
