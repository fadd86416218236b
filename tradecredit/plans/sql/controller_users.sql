SELECT u.user_id,
  coalesce(bool_or(u.role = s.credit_controller), false) AS is_credit_controller,
  coalesce(bool_or(u.role = s.overdue_controller), false) AS is_overdue_controller
FROM user_roles u, account_settings s GROUP BY u.user_id
