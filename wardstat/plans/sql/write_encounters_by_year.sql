-- The stored rows with their admission year, as read back from the year folders.
SELECT *, year(admit_date)::INTEGER AS admit_year FROM encounters
