-- Silver terms: term_group dropped, each exact '&amp;' in name replaced by '&'.
SELECT term_id, replace(name, '&amp;', '&') AS name, slug FROM terms
