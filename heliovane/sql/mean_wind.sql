sum(round(wind_potential * 100)) / (100 * count(wind_potential))
