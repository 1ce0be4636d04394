-- uses: audited_files
SELECT * FROM audited_files WHERE len(missing_keys) > 0
