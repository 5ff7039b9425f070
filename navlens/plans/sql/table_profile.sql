-- table_profile: reference statement in DuckDB SQL over the input tables as views.
SELECT 'nav_history' AS table_name, 1::BIGINT AS position, 'scheme_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_code IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'nav_history' AS table_name, 2::BIGINT AS position, 'date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'nav_history' AS table_name, 3::BIGINT AS position, 'nav' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE nav IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'nav_history' AS table_name, 4::BIGINT AS position, 'scheme_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_name IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'nav_history' AS table_name, 5::BIGINT AS position, 'isin' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE isin IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'nav_history' AS table_name, 6::BIGINT AS position, 'published_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) FILTER (WHERE published_at IS NULL) AS missing FROM nav_history
UNION ALL SELECT 'scheme_master' AS table_name, 1::BIGINT AS position, 'scheme_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_code IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 2::BIGINT AS position, 'isin' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE isin IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 3::BIGINT AS position, 'isin2' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE isin2 IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 4::BIGINT AS position, 'scheme_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_name IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 5::BIGINT AS position, 'amc' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE amc IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 6::BIGINT AS position, 'scheme_type' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_type IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 7::BIGINT AS position, 'category' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 8::BIGINT AS position, 'category_sub' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE category_sub IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 9::BIGINT AS position, 'category_group_clean' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE category_group_clean IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 10::BIGINT AS position, 'category_group' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE category_group IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 11::BIGINT AS position, 'scheme_plan' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_plan IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 12::BIGINT AS position, 'scheme_option' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE scheme_option IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 13::BIGINT AS position, 'first_date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE first_date IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 14::BIGINT AS position, 'last_date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE last_date IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 15::BIGINT AS position, 'is_active' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) FILTER (WHERE is_active IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 16::BIGINT AS position, 'is_stale' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) FILTER (WHERE is_stale IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 17::BIGINT AS position, 'txic_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE txic_code IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 18::BIGINT AS position, 'aaum_cr_quarterly_avg' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE aaum_cr_quarterly_avg IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 19::BIGINT AS position, 'aaum_quarter' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE aaum_quarter IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 20::BIGINT AS position, 'aaum_quarter_end' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE aaum_quarter_end IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 21::BIGINT AS position, 'nav_date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE nav_date IS NULL) AS missing FROM scheme_master
UNION ALL SELECT 'scheme_master' AS table_name, 22::BIGINT AS position, 'nav' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE nav IS NULL) AS missing FROM scheme_master
