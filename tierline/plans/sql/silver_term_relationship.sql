-- Silver term_relationship: term_order dropped.
SELECT object_id, term_taxonomy_id FROM term_relationship
