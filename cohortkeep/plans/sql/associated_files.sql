-- The listed files that are research data.
SELECT * FROM listed_files WHERE file_type = 'Submission Associated File'
