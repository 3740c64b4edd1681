-- uses: loaded_chambers AS chambers, crosswalk_rows
SELECT * EXCLUDE (version_no) FROM crosswalk_rows
