-- uses: snapshot_profile
SELECT *
FROM snapshot_profile
QUALIFY count(*) OVER () > 1 AND row_number() OVER (ORDER BY version_no DESC) <= 2
