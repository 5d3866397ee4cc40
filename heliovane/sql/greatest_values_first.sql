lat DESC NULLS LAST, lon DESC NULLS LAST, temp DESC NULLS LAST,
humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, clouds DESC NULLS LAST
