-- Silver term_taxonomy: description and parent dropped.
SELECT term_taxonomy_id, term_id, taxonomy FROM term_taxonomy
