SELECT value FROM $ride_distance_report
