WITH
-- with settled_pages
SELECT * EXCLUDE (records) FROM settled_pages
