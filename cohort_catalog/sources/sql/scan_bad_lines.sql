SELECT release, file, record_nr, len(header)::INT AS n_expected, len(fields)::INT AS n_fields, record_text
FROM split_records WHERE overlong
