-- The logged rows with a label and usable logits, and their loss.
-- uses: logged_margins
SELECT *, (prediction = label)::INT AS hit,
       max_logit - logits[label + 1] + ln(exp(logits[1] - max_logit) + exp(logits[2] - max_logit))
           AS row_loss
FROM logged_margins
WHERE label IN (0, 1) AND margin IS NOT NULL
