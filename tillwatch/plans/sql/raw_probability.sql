-- Unicode upper-cases ß to SS, which DuckDB's upper() does not.
least(amount / 1000, 0.8::DOUBLE)
    + CASE contains(upper(replace(merchant, 'ß', 'ss')), 'SUSPICIOUS') WHEN true THEN 0.3 WHEN false THEN 0 END
