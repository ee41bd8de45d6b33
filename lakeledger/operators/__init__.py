"""DataFrame operators: dedup, upserts, joins, layout, policies and sketches."""
