SELECT *, NULL::VARCHAR AS co2 FROM logger_rows
