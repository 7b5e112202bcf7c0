CASE
    WHEN fraud_probability > 0.7 THEN 'HIGH FRAUD RISK: This transaction shows multiple risk factors.'
    WHEN fraud_probability > 0.3 THEN 'MODERATE FRAUD RISK: Some suspicious patterns detected.'
    ELSE 'LOW FRAUD RISK: Transaction appears normal.'
END
|| ' Amount of $$' || amount || ' from merchant ''' || merchant || ''' has '
|| printf('%.1f', floor(1000 * fraud_probability + 0.5) / 10) || '% fraud probability.'
