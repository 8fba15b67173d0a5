-- uses: star
SELECT * FROM dim_seller
