"""Parse landed responses into typed rows and profile their contents."""
