-- uses: star
SELECT * FROM dim_store
