-- uses: gold_web_conversions
SELECT * FROM gold_web_conversions
