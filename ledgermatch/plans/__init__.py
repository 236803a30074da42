"""Jobs over a folder of stored tables: each takes a session and the folder and
returns a lazy DataFrame (or writes its outputs and returns what it wrote)."""
