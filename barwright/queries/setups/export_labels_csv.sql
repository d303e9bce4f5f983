SELECT label_id, symbol, timeframe, start_ts, end_ts, label, annotator, labelled_at, note
FROM setup_labels
