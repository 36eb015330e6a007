"""The three published marts: users, zones and friend recommendations."""
