SELECT DISTINCT priority FROM judged
