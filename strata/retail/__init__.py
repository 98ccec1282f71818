"""The retail flow: six landing feeds through bronze, silver and gold."""
