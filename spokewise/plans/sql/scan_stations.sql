SELECT id, latitude, longitude FROM station_feed
