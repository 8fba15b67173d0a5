-- uses: star
SELECT * FROM dim_supplier
