"""Statistical models fitted to bookings and spend."""
