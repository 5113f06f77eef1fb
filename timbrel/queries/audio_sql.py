"""DuckDB reference SQL for the corpus listing. Audio decoding queries are tested against a brute-force reference."""

SCAN_AUDIO_CORPUS = """
    SELECT path AS clip_id, split_part(path, '/', 1) AS genre, split_part(path, '/', 2) AS filename,
           length, modification_time
    FROM audio_files
    WHERE len(string_split(path, '/')) = 2 AND NOT starts_with(path, '/') AND ends_with(path, '.wav')"""
