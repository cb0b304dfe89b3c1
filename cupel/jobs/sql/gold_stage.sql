SELECT table_name, row_count, unmatched_rows FROM star_totals
