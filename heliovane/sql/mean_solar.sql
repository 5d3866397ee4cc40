sum(round(solar_potential * 100)) / (100 * count(solar_potential))
