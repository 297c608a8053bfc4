-- after: final_recommendations
-- The full refresh returns the final recommendations it publishes.
SELECT * FROM final_recommendations
