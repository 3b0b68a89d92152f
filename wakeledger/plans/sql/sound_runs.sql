-- uses: co2_intensity
SELECT * FROM co2_intensity WHERE sound
