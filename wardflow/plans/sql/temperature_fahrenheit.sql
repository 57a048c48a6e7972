-- Body temperatures as read and in Fahrenheit.
-- uses: extracted_numbers
SELECT row_id, subject_id, charttime, number AS reading,
       if(number < 50, 1.8 * number + 32, number) AS fahrenheit, number < 50 AS converted
FROM extracted_numbers
WHERE feature = 'body_temperature'
