SELECT mark_key, MAX(mark_ts) AS mark_ts FROM load_marks GROUP BY mark_key
