SELECT release, text['PARTICIPANT_ID'] AS participant_id, number['VARIANT_ID'] AS variant_id
FROM file_rows WHERE file = 'whowhen.csv'
