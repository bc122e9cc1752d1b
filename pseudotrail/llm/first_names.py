"""Common first names by gender and script; names that are also everyday words are left out.

No name stands in two lists, so different names keep different surrogates.
"""

from __future__ import annotations

FIRST_NAMES = {gender: tuple(names.split()) for gender, names in {
    "female": """
        Abigail Ada Adriana Agata Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Alison Amanda Amélie Amina Amy
        Ana Anastasia Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annie Antonella Aoife Astrid Audrey Aurélie
        Ayşe Barbara Beata Beatrice Beatriz Becky Berta Beth Bettina Betty Beverly Bianca Birgit Bonnie Brenda Brigitte Britta
        Camila Camille Carla Carmen Carol Caroline Carolyn Catherine Cathy Cecilia Céline Chantal Charlotte Cheryl Chiara
        Chloe Chloé Christa Christina Christine Cindy Claire Clara Claudia Concepción Corinna Cristina Cynthia Dagmar Daniela
        Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorota Dorothy Edith Eileen Elaine Eleanor Elena Eleni
        Elif Elisa Elisabeth Elizabeth Elke Ella Ellen Élodie Elsa Emilia Emily Emma Erika Esther Eugenia Eva Evelyn Ewa Fatima
        Federica Fernanda Fiona Frances Francesca Françoise Franziska Frieda Gabriela Gabriele Geneviève Gertrud Gisela Giulia
        Gloria Greta Gudrun Hannah Hanna Heather Heidi Heike Helen Helena Helga Hélène Henrietta Hilda Ilaria Ilse Inés Ines
        Inge Ingrid Irene Irina Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jennifer
        Jenny Jessica Jill Joan Joanna Johanna Josefa Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Justyna
        Jutta Karen Karin Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Katie Katja Kayla Kelly Kerstin
        Kimberly Kirsten Kristin Lara Larissa Laura Lauren Laurence Lea Léa Lena Leonie Leticia Lina Linda Lisa Liv Lorena
        Louise Lucia Lucía Lucie Lucy Luisa Lydia Maddalena Madison Magdalena Małgorzata Manon Manuela Marcela Margaret
        Margarita Margot Maria María Mariana Marianne Marie Marina Marion Marlene Marta Martha Martina Mary Mathilde Maureen
        Megan Melanie Melissa Mercedes Mia Michelle Mónica Monica Monika Nadia Nadine Nancy Natalia Natalie Nathalie Nicole
        Nina Noemi Nora Nuria Olga Olivia Paola Patricia Paula Pauline Petra Pilar Priya Rachel Ramona Raquel Rebecca Regina
        Renate Rita Roberta Rocío Rosa Rosemary Roswitha Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Sharon Sheila
        Shirley Silke Silvia Simone Sofía Sofie Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Susan Susana Susanne Suzanne
        Svetlana Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Tina Ulrike Ursula Ute Valentina Valérie Vanessa Vera
        Verónica Veronica Veronika Victoria Virginie Wendy Yolanda Yvonne Zeynep Zoe Zofia""",
    "male": """
        Aaron Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Alfredo Ali
        Álvaro Anders André Andreas Andrés Andrew Andrzej Angelo Anthony Antoine Anton Antonio Arnaud Arthur Arturo Axel
        Baptiste Bastien Ben Benjamin Benoît Bernard Bernd Bernhard Björn Bogdan Boris Brandon Brian Bruce Bruno Bryan Carl
        Carlos Cédric César Charles Christoph Christophe Christopher Claude Claus Colin Craig Cristian Damien Daniel Darren
        David Dennis Derek Didier Diego Dieter Dietmar Dimitri Dirk Dmitri Dominik Donald Douglas Dylan Eduardo Edward Edwin
        Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernst Esteban Étienne Eugene Fabian Fabio Federico Felipe Felix
        Fernando Filip Florian Francesco Francis Francisco François Frank Franz Fred Frédéric Frederick Friedrich Fritz Gabriel
        Gary Geoffrey Georg George Georges Gerald Gérard Gerhard Gilles Giorgio Giovanni Giuseppe Gonzalo Gordon Gregory
        Grzegorz Guido Guillaume Guillermo Günter Günther Gustav Hans Harald Harold Harry Hartmut Hassan Hector Heinrich Heinz
        Helmut Henri Henrik Henry Herbert Hermann Horst Howard Hugo Ian Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime Jakob
        Jakub James Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Joe Joel Johan
        Johann Johannes John Jonas Jonathan Jörg Jorge José Joseph Joshua Juan Julian Julien Jürgen Justin Karl Keith Kenneth
        Kevin Klaus Konrad Krzysztof Kurt Kyle Lars Laurent Lawrence Leo Leon Leonard Leonardo Lorenzo Louis Luca Lucas Luis
        Luigi Luke Łukasz Maciej Manfred Manuel Marc Marcel Marcin Marco Marcos Marek Mario Mark Markus Martin Mateo Mateusz
        Mathieu Matteo Matthew Matthias Maurice Max Maximilian Mehmet Michael Michał Michel Miguel Mike Mohamed Mohammed Moritz
        Mustafa Nathan Neil Nicholas Nicolas Niklas Nikolai Nils Noah Norbert Olaf Oliver Olivier Omar Oscar Óscar Otto Pablo
        Paolo Pascal Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rainer Rajesh Ralf Ralph Ramón
        Raphaël Raúl Raymond René Ricardo Riccardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rüdiger Rudolf
        Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian Sébastien Serge Sergei Sergio Siegfried Simon Stanisław Stefan
        Stefano Stephen Steve Steven Stuart Sven Theo Théo Thierry Thomas Thorsten Tim Timothy Tobias Todd Tomás Tomasz Tommy Tony
        Torsten Travis Ulrich Uwe Valentin Victor Vincent Vladimir Volker Walter Wayne Werner William Wojciech Wolfgang Xavier
        Yannick Yusuf Yves Zachary""",
    "female, Cyrillic": """
        Александра Алина Алиса Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана
        Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита
        Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна
        Юлия Яна""",
    "male, Cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид
        Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тарас Тимофей Фёдор Юрий
        Ярослав""",
    "female, Greek": """
        Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα
        Κωνσταντίνα Μαρία Παναγιώτα Παρασκευή Σοφία Χριστίνα""",
    "male, Greek": """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας Ιωάννης Κώστας
        Κωνσταντίνος Μιχάλης Νίκος Νικόλαος Παναγιώτης Σπύρος Χρήστος""",
    "female, South Asian": "Ananya Anjali Deepika Divya Kavita Lakshmi Meera Neha Nisha Pooja Priyanka Shreya Sunita Swati",
    "male, South Asian": "Amit Anil Arjun Ashok Deepak Manoj Rahul Rohan Sandeep Sanjay Sunil Suresh Vijay Vikram",
    "female, East Asian": "Akiko Haruka Hyejin Jing Keiko Mei Naoko Sakura Soojin Xiaoli Yoko Yuki",
    "male, East Asian": "Akira Hao Hiroshi Jinwoo Kenji Minho Ming Satoshi Takashi Takeshi Wei Zhiwei",
}.items()}
