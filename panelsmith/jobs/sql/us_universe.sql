SELECT DISTINCT index_id, run_date, ticker FROM us_member_rows
