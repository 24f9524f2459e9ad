"""Jobs over a folder of tables: each function takes a session and the folder and returns a DataFrame."""
