FROM {{curated_rows of readings}}
