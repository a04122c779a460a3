"""Named jobs. Each takes a session and a data folder, reads the tables it
needs with their fixed schemas and returns the result DataFrame; jobs that
store data write under the session's shared folder."""
