SELECT record_id, file, record_no, warc_date, target_uri
FROM warc_records WHERE warc_type = 'response' AND starts_with(warc_content_type, 'application/http')
