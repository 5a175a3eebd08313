-- The most recent registration of each tax id.
SELECT * EXCLUDE (downloaded_on) FROM cleaned_downloads WHERE downloaded_on IS NULL
