SELECT * FROM $complete_station_records WHERE abs(latitude) <= 90 AND isfinite(latitude + longitude)
