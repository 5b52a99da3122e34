SELECT * EXCLUDE (checked, fires) FROM {{rule_checks of $source}} WHERE fires
