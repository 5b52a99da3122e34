FROM legacy_averages
